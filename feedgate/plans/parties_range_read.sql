-- The whole party master.
SELECT * FROM parties
