SELECT * FROM (VALUES ('standard', 5.99), ('mid_tier', 9.99), ('expedited', 14.99), ('overnight', 24.99))
    AS fees(shipping_option, fee)
