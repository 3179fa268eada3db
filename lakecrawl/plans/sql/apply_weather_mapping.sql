SELECT rowid, datetime, tempout, hitemp, lowtemp, outhum, dewpt, windspeed, winddir, windrun, hispeed, hidir,
       windchill, heatindex, thwindex, bar, rain, rainrate, heatdd, cooldd, intemp, inhum, indew, inheat, inemc,
       inairdensity, windsamp, windtx, issrecpt,
       CASE WHEN arcint BETWEEN -32768 AND 32767 THEN CAST(arcint AS SMALLINT) END AS arcint
FROM weather_readings
