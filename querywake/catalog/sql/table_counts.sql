SELECT unnest(['users', 'sessions', 'queries', 'search_results', 'click_events']) AS tbl,
       unnest([
           (SELECT count(*) FROM users),
           (SELECT count(*) FROM sessions),
           (SELECT count(*) FROM queries),
           (SELECT count(*) FROM search_results),
           (SELECT count(*) FROM click_events)
       ]) AS row_count
