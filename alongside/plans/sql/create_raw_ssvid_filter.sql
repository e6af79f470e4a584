WITH feed AS (FROM ais_positions WHERE ssvid IN (SELECT ssvid FROM vessel_registry WHERE watchlisted))
FROM ($_detected)
