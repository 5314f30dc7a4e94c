-- Key and creation date of active parties.
SELECT party_id, creation_date FROM parties WHERE status = 'A'
