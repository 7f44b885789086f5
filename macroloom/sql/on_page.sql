/* whether position is on the request's page, which has $1 rows by default */
(position > skipped AND position - skipped <= coalesce(page_size, $1))
