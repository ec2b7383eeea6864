-- Every clean poll matched to each opening interval of its store and weekday that contains it.
WITH {shared}
SELECT poll_id, store_id, status, local_date, local_time_us, shift_start_us, shift_end_us FROM matched
