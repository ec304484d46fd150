-- uses: pollutants, refine_readings
SELECT *, (SELECT count(*) FROM refine_readings WHERE parameter = pollutant_code) AS readings FROM pollutants
