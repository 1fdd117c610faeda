SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'),
                      (-1, 'Unknown Payment Type')) AS p(payment_type_id, payment_type)
