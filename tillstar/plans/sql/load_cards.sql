SELECT * FROM dim_cards
