SELECT * FROM request_log WHERE env = 'RELEASE' AND logtype <> 'CourierInquiryLog'
