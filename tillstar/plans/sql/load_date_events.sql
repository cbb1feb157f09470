SELECT * FROM dim_dates
