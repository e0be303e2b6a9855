SELECT * EXCLUDE (rule_set) FROM all_findings WHERE rule_set = 'default'
