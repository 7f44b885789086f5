({{sound_page}} AND coalesce(p ->> 'sort_order', 'asc') IN ('asc', 'desc'))
