-- The requests of a few hosts.
-- uses: parsed_requests
SELECT host, datetime, path, bytes FROM parsed_requests
WHERE host IN ('proxy.drethmoor.example', 'pla0.venokri.example', '10.0.0.4', 'absent.example')
