SELECT * FROM {{changed_voters}} WHERE sir_verified = 1
