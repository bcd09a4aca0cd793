SELECT indicateur, valeur, unite, source, url,
       CAST(valeur AS VARCHAR) || ' ' || unite AS label
FROM macro_indicators
