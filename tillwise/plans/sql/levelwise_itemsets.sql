SELECT itemset, k, ext_count, support FROM kept_sets
