-- Whole hours from the instant $1 to the later instant $2.
(epoch_us($2) - epoch_us($1)) // 3600000000
