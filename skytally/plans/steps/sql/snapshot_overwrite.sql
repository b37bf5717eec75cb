-- Only the delivery stored last remains.
SELECT * FROM newest_delivery
