/* whether an entry's real-time dates share a day with the period, if one is asked for */
(coalesce(first_day, last_day) IS NULL
 OR coalesce(greatest(realtime_start, first_day) <= least(realtime_end, last_day), true))
