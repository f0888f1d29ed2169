SELECT id, slug, title, details, event_date, fee, rating, is_public, tags,
       venue IS NOT NULL AS has_venue, venue.hall AS venue_hall, venue.seats AS venue_seats,
       hex(thumbnail) AS thumbnail_hex, created_at, updated_at,
       if(row_number() OVER (ORDER BY updated_at, id) <= 100, 1, 2) AS run_no
FROM calendar_entries
WHERE updated_at IS NOT NULL AND (updated_at, id) > (TIMESTAMP '2026-07-24 02:30:00.499999', 0)
