-- Every typed feed row with the rules that it breaks.
-- uses: typed_feed
SELECT *, list_filter([
    CASE WHEN user_id IS NULL OR product_id IS NULL OR seller_id IS NULL THEN 'R1' END,
    CASE WHEN abs(final_price - round(price::DECIMAL(20,2) * (100 - discount) * 0.01, 2)) <= 5 THEN NULL ELSE 'R4' END,
    CASE WHEN delivery_status IN ('IN TRANSIT', 'DELIVERED', 'DELAYED', 'RETURNED')
          AND payment_method IN ('UPI', 'Credit Card', 'Debit Card', 'Cash on Delivery')
          AND device IN ('Mobile App', 'Web', 'Tablet')
          AND category IN ('Electronics', 'Home', 'Sports', 'Beauty', 'Clothing') THEN NULL ELSE 'R5' END,
    CASE WHEN price > 0 AND discount BETWEEN 0 AND 70 AND final_price >= 0 AND stock BETWEEN 0 AND 500
         THEN NULL ELSE 'R6' END,
    CASE WHEN purchase_date BETWEEN DATE '2024-03-31' AND DATE '2026-03-31' THEN NULL ELSE 'R7' END
], lambda rule: rule IS NOT NULL) AS rules
FROM typed_feed
