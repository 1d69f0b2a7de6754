WITH RECURSIVE lines AS (
    SELECT DISTINCT o_id, sku_id FROM user_order
), total AS (
    SELECT count(DISTINCT o_id) AS n, greatest(2, ceil(count(DISTINCT o_id) / 10000)) AS least FROM user_order
), held AS (
    SELECT o_id, [sku_id] AS products FROM lines
    UNION ALL
    SELECT o_id, list_append(products, sku_id) FROM held JOIN lines USING (o_id) WHERE sku_id > products[-1]
), frequent AS (
    SELECT products, count(*) AS orders FROM held GROUP BY products HAVING count(*) >= (SELECT least FROM total)
), rules AS (
    SELECT list_filter(products, lambda p: p <> consequent) AS antecedent, consequent, orders
    FROM (SELECT products, unnest(products) AS consequent, orders FROM frequent WHERE len(products) > 1)
)
SELECT r.antecedent, r.consequent, r.orders, r.orders / a.orders AS confidence, r.orders * n / (a.orders * c.orders) AS lift
FROM rules r JOIN frequent a ON a.products = r.antecedent JOIN frequent c ON c.products = [r.consequent], total
