((p ->> '$1') IS NULL OR {{day: p ->> '$1'}} IS NOT NULL)
