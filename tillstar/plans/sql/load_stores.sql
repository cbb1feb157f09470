SELECT * FROM dim_stores
