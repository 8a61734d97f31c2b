SELECT id, '[' || array_to_string(premise, ', ') || '],' || then_also AS rule_line FROM published
