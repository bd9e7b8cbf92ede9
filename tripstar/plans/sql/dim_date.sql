-- The calendar seed as the date dimension.
SELECT date_id, date_actual FROM calendar_days
