-- Rules that point to ping-pong rework.
-- uses: mined_rules with rework_evidence as breach_evidence
SELECT rule_order, antecedent, consequent, support, confidence, lift, frequency FROM mined_rules_of_rework_evidence
