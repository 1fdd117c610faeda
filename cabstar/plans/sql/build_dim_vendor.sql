SELECT * FROM (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc'), (-1, 'Unknown Vendor')) AS v(vendor_id, vendor_name)
