SELECT o_orderkey,
       if(o_orderstatus = 'P', 'Discounted', o_orderstatus) AS payment_status,
       if(o_orderstatus = 'P', o_totalprice * 0.9::DOUBLE, o_totalprice) AS total_amount,
       (SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey) AS line_count
FROM orders
WHERE (o_orderstatus = 'F' AND o_orderdate < TIMESTAMP '1996-01-01') IS NOT TRUE
