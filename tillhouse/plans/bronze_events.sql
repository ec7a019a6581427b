SELECT * FROM accepted_events
