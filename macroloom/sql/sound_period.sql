({{day_or_absent: realtime_start}} AND {{day_or_absent: realtime_end}})
