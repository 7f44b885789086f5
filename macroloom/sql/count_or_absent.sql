((p ->> '$1') IS NULL OR coalesce({{integer: p -> '$1'}} >= 0, false))
