-- Rules that point to a breach.
-- uses: mined_rules
SELECT rule_order, antecedent, consequent, support, confidence, lift, frequency FROM mined_rules
