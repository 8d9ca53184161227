-- uses: parsed_quotes
SELECT key, error, count(*) AS messages, sum(copies - 1) AS repeats FROM parsed GROUP BY key, error
