WITH listing AS (
    SELECT shop_no, local_ts FROM production JOIN hit USING (row_id)
    WHERE logtype = 'MarketListingLog'
),
counted AS (
    SELECT ticket_id, s.shop_no, p.shop_no <> s.shop_no AS is_peer, count(l.local_ts) AS n
    FROM form f
    JOIN active_shop s ON s.shop_no = trim(f.shop_no, ' ')
    JOIN active_shop p ON p.shop_no = s.shop_no OR (p.rgn2_cd = s.rgn2_cd AND p.ct_cd = s.ct_cd)
    LEFT JOIN listing l ON l.shop_no = p.shop_no AND l.local_ts BETWEEN start_ts AND end_ts
    WHERE start_ts <= end_ts
    GROUP BY ticket_id, s.shop_no, p.shop_no
)
SELECT own.ticket_id, own.shop_no, own.n AS listings, count(peer.n) AS peers,
    count(*) FILTER (peer.n > own.n) AS peers_ahead, avg(peer.n) AS peer_mean
FROM counted own LEFT JOIN counted peer ON peer.ticket_id = own.ticket_id AND peer.is_peer
WHERE NOT own.is_peer
GROUP BY ALL
