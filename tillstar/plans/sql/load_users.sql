SELECT * FROM dim_users
