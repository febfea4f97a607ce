-- The five strongest breach rules.
-- uses: root_cause_rules
SELECT * FROM root_cause_rules WHERE rule_order <= 5
