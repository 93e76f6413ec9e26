SELECT * FROM type_counts WHERE requests > 0
