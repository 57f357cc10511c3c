-- The number $1 with thousands commas and $2 decimals, rounded half to even; null if unreadable.
(
    SELECT if(number < 0, '-', '') || format('{:,}', rounded // unit)
        || '.' || lpad((rounded % unit)::VARCHAR, $2, '0')
    FROM (
        SELECT {{decimal $1::VARCHAR 38,18}} AS number,
            replace(abs(number)::VARCHAR, '.', '')::HUGEINT AS digits,
            (10 ** $2)::HUGEINT AS unit,
            (10 ** (18 - $2))::HUGEINT AS cut,
            digits // cut + (2 * (digits % cut) + digits // cut % 2 > cut)::INT AS rounded
    )
)
