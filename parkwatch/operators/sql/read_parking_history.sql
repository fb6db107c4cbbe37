-- the stored parking history as it is
SELECT * FROM parking_history
