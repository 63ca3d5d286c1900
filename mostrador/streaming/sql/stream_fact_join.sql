SELECT * FROM @named_fact
