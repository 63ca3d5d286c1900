SELECT * EXCLUDE (raw) FROM @typed_purchases
