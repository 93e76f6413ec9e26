SELECT * FROM loose_chain
