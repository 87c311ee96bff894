-- An instant as UTC wall-clock time, whatever the connection's time zone.
make_timestamp(epoch_us($1))
