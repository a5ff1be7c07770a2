-- Which pages each customer viewed on a day.
SELECT DISTINCT cliente_id, pagina_acessada, '{anomesdia}' AS anomesdia
FROM clicks
WHERE year = '{year}' AND month = '{month}' AND day = '{day}'
