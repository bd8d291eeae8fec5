SELECT customer_id, street, city,
       regexp_replace(regexp_replace(street, 'Rd\z', 'Road'), 'St\z', 'Street') AS new_street
FROM addresses
