SELECT * FROM request_log WHERE env = 'RELEASE' AND servicetype = 'MARKET'
