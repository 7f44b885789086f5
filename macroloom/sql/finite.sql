/* null for an infinite or undefined number */
(CASE WHEN isfinite($1) THEN $1 END)
