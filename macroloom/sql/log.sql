/* the logarithm of a positive number */
ln(CASE WHEN $1 > 0 THEN $1 END)
