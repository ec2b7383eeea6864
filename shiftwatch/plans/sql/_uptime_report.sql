-- The documented uptime report without its run id.
WITH {shared}, {report}
SELECT * FROM report
