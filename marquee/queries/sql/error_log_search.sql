-- The log lines that hold ERROR.
SELECT DISTINCT line_id, replica, line FROM service_log WHERE contains(line, 'ERROR')
