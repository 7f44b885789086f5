({{count_or_absent: limit}} AND {{count_or_absent: offset}})
