SELECT review_id,
       [word FOR word IN ['protein', 'serum', 'yoga', 'sleep', 'resistance', 'dumbbell', 'lotion', 'collagen',
                          'diffuser', 'kadha', 'lip', 'vitamin', 'omega', 'foam', 'rose', 'bamboo']
        IF contains(lower(product), word)][1] AS keyword,
       CASE WHEN keyword IS NULL THEN 'other'
            WHEN keyword IN ('protein', 'sleep', 'omega', 'rose') THEN 'effectiveness'
            WHEN keyword = 'lotion' THEN 'packaging'
            WHEN keyword = 'kadha' THEN 'delivery'
            WHEN keyword = 'lip' THEN 'pricing'
            WHEN keyword = 'bamboo' THEN 'customer_support'
            ELSE 'product_quality' END AS theme,
       coalesce(sentiment_label, 'neutral') AS sentiment
FROM product_reviews
