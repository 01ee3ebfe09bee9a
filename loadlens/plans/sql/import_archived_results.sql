-- uses: _archive_results
SELECT * FROM _archive_results
