SELECT * FROM (VALUES
    (1, 'Yellow', 'Yellow taxi cabs - can pick up passengers anywhere in NYC'),
    (2, 'Green', 'Green taxi cabs - can pick up passengers in outer boroughs and upper Manhattan'),
    (-1, 'Unknown', 'Unknown taxi type')) AS t(taxi_type_id, taxi_type_name, taxi_type_description)
