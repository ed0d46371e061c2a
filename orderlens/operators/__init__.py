"""DataFrame -> DataFrame reports, grouped by theme.

* ``model``     - order-grain model tables (aggregates, facts, delivery, delay, detail, category bridge)
* ``sales``     - monthly sales, top categories, states, payment types, score shares
* ``funnel``    - fulfilment funnel, stage retention, review coverage, monthly fulfilment
* ``customers`` - RFM, purchase frequency, spend segments
* ``delay``     - delivery delay, review experience, category risk and priority
* ``dashboard`` - dashboard KPIs, status splits, lifetime bands, category/state/time views
* ``quality``   - missing values, key uniqueness, orphans, histograms, previews
* ``stats``     - proportion tests and the logistic bad-review model
* ``sellers``   - seller-side delivery performance, seller-to-customer state lanes
* ``geography`` - late rate by seller-to-customer distance band
* ``reviews``   - review answer time per score
"""
