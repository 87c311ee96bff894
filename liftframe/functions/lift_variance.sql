-- The unpooled variance of a lift, from control's hits and size and then treatment's.
CASE WHEN $2 > 0 AND $4 > 0 THEN $1 / $2 * (1 - $1 / $2) / $2 + $3 / $4 * (1 - $3 / $4) / $4 END
