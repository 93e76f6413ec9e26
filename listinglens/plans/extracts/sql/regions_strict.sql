SELECT * FROM strict_chain
