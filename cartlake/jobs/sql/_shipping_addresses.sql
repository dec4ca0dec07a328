SELECT user_id, max(address.address_id) AS address_id
FROM (SELECT user_id, unnest(addresses) AS address FROM shop_users)
WHERE address.address_type = 'shipping'
GROUP BY user_id
