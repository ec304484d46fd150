WITH schemas(table_name, definition) AS (VALUES
    ('refine_readings', 'record_id bigint,station_id string,location string,parameter string,value double,unit string,'
        || 'timestamp timestamp,latitude double,longitude double,country string,city string,source_name string'),
    ('refine_weather', 'variable string,value double,forecast_time timestamp,grid_lat double,grid_lon double,'
        || 'cycle_date date,cycle_hour int'),
    ('dim_station', 'station_id string,name string,country string,city string,latitude double,longitude double,'
        || 'sensor_type string,region string'),
    ('dim_date', 'date_key string,full_date date,year int,month int,day int,day_of_week string,month_name string,quarter int')
), written AS (
    SELECT table_name, split_part(entry, ' ', 1) AS column_name, split_part(entry, ' ', 2) AS written_type
    FROM (SELECT table_name, unnest(string_split(definition, ',')) AS entry FROM schemas)
), declared AS (
    SELECT table_name, lower(column_name) AS column_name, count(*) AS times, min(lower(data_type)) AS declared_type
    FROM catalog_columns SEMI JOIN schemas USING (table_name)
    GROUP BY 1, 2
)
SELECT
    table_name, column_name,
    CASE WHEN times > 1 THEN 'duplicate' WHEN times IS NULL THEN 'undeclared' WHEN written_type IS NULL THEN 'not_written'
        WHEN declared_type IS DISTINCT FROM written_type THEN 'type_mismatch' END AS problem,
    declared_type, written_type
FROM declared FULL JOIN written USING (table_name, column_name)
WHERE problem IS NOT NULL
