-- The interpolated status timeline of every observed shift.
WITH {shared}
SELECT store_id, local_date, shift_start_us, shift_end_us, poll_id, status, seg_start_us, seg_end_us FROM segments
