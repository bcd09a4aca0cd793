SELECT date, strftime(date, '%d/%m/%Y') AS date_affichee, type, description
FROM change_log
ORDER BY date DESC NULLS LAST
