-- uses: crewlist
SELECT * FROM crewlist WHERE crew_type = 'Cast'
