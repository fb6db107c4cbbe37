-- the stored forecast history as it is
SELECT * FROM traffic_history
