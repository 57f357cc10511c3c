-- The known order statuses.
FROM (VALUES
    (1, 'COMPLETED', 'Completed', 'Successful', 8),
    (2, 'CANCELLED', 'Cancelled', 'Failed', 2),
    (3, 'CANCELLED_BY_SYSTEM', 'Cancelled by System', 'Failed', 1),
    (4, 'IN_APPEAL', 'In Appeal', 'Pending', 7),
    (5, 'DISTRIBUTING', 'Distributing', 'Processing', 6),
    (6, 'BUYER_PAYED', 'Buyer Payed', 'Processing', 5),
    (7, 'TRADING', 'Trading', 'Processing', 4),
    (8, 'PENDING', 'Pending', 'Pending', 3),
    (9, 'UNKNOWN', 'Unknown', 'Unknown', 0)
) statuses (status_key, status_code, status_name, status_category, priority)
