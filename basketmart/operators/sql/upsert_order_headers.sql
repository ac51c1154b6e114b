SELECT * FROM headers
