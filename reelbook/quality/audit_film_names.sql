-- uses: name_audit
SELECT * FROM name_audit WHERE type = 'Film'
